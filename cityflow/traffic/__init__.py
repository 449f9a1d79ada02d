"""Traffic readings: cleaning, data quality, congestion scores and summaries."""
