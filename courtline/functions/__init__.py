"""Column expressions shared by the jobs."""

from courtline.functions import codes

__all__ = ["codes"]
