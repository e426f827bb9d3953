"""Scheduler entry points. Each job reads its sources, writes its tables and is safe to retry."""
