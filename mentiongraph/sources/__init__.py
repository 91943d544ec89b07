"""Raw inputs, record decoding and stored tables."""
