"""Continuous jobs over landed rows and archive responses, restartable from checkpoints."""
