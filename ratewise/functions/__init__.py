"""Column expressions shared by the jobs: JSON validation, key hashing, vector math."""
