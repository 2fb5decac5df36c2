"""User demographics and geographic distribution."""
