"""DataFrame operators: windows, features, recurrence, modes and sequences."""
