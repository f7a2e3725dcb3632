"""DataFrame-to-DataFrame building blocks of the ad-analytics jobs."""
