"""DataFrame-to-DataFrame operators.  Every operator groups or joins by
``subject_id`` so that people are independent units of work."""
