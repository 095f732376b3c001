"""Revenue reporting, payment reconciliation and settlement."""
