"""Writers for dumps, cleaned rows, marts, problem reports and batch-updated tables."""
