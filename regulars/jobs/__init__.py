"""Batch jobs on a ``Store``.

Each job commits all its writes atomically and takes its dates as arguments, so it can be
interrupted at any point and safely rerun.
"""
