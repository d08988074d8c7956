"""Learners that fit all fold models in shared passes over the data, and the models they produce."""
