"""End-to-end batch jobs that combine sources, models and stores."""
