"""Sales order staging, summaries and machine learning."""
