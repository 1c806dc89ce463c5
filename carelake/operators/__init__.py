"""DataFrame -> DataFrame building blocks: staging, marts, checks, reports, history."""
