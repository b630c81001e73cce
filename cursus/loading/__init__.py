"""Load feeds into the warehouse.

A load aggregates all files of a feed together, then computes and writes the resulting changes.
It commits them one source file at a time, in the order in which their rows take effect.
"""
