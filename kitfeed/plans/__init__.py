"""End-to-end plans: the feed job, its variants, reports and publishing."""
