"""Jobs that write: seeding, rescoring, backfill, uploads, interventions, training."""
