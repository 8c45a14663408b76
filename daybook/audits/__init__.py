"""Load audits: failures, drift, and source-to-target reconciliation."""
