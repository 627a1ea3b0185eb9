"""The three summary tables: per day and borough, per month and hour, and per zone."""
