"""Jobs that extract observations, compare them with the stored copy and deliver the changes."""
