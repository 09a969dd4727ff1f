"""DataFrame-to-DataFrame steps: cleaning, names, durations, availability,
forecast intervals, the forecast model, audits and approximate statistics."""
