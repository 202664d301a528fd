{{precompute_indicators}}
