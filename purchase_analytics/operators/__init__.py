"""Reusable DataFrame operators: top-k, per-key latest rows, global ranks, fill."""
