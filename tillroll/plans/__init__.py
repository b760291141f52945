"""The pipeline's jobs: silver cleaning, gold summaries, reports, audits and histories."""
