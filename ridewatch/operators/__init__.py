"""Operators over ride updates: tumbling windows, rankings, aggregates,
newest-per-key boards, status runs, sketches and arrival analysis."""
