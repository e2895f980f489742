"""Output storage: warehouse tables and views, snapshots and shared scratch space."""
