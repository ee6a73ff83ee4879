"""DataFrame -> DataFrame operators: profile, clean, features, sampling, scaling,
clustering and evaluation. Each works on any table with suitable columns."""
