"""The shop analyses: functions from DataFrames to one lazy DataFrame."""
