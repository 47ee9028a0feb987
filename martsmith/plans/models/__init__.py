"""Models trained on the mart: delays, uptake, product types, segments, preferences and revenue."""
