"""Multi-step jobs that keep tables: full builds and incremental maintenance."""
