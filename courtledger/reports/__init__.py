"""Team and player reports over the whole feed."""
