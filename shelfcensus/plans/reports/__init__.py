"""The three standard reports and their intermediate stages."""
