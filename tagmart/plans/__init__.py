"""The question-and-answer models: staging, marts, analyses and metrics."""
