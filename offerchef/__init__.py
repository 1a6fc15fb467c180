"""Spark jobs that turn a grocer's personalized offers into one recipe per loyalty customer."""
