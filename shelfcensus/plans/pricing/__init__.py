"""Price analyses by product and city."""
