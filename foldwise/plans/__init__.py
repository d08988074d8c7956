"""Pipelines that combine operators, learners and sinks for fold assignment, training, prediction and comparison."""
