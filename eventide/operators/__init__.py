"""DataFrame -> DataFrame building blocks used by the jobs in ``eventide.plans``."""
