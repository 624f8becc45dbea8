"""Models built on historical data: volume forecasting, failure risk, load shape clustering and spike root causes."""
