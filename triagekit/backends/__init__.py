"""Language-model backends and the partition-parallel model-call stage."""
