"""Models fitted to trip data: durations, long trips, demand, hourly profiles and anomalies."""
