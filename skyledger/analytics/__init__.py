"""Climate reports and forecasts over silver tables with one row per governorate and observation time."""
