"""Batch jobs. Each reads its inputs, applies operators and writes its outputs under one output directory."""
