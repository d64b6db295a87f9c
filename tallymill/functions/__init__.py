"""Column expressions for calendar keys, nested event parameters and counter log parsing."""
