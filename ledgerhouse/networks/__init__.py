"""Graph analytics on shared accounts and transfers."""
