"""Dashboard colour thresholds for `bucketize`. A value equal to a threshold gets the higher bucket's colour."""

# Thresholds for the single-value tiles, keyed by column. The map reuses the temperature tile's thresholds.
TILE_THRESHOLDS = {
    "main_temp": ("blue", 15, "green", 25, "orange", 35, "red"),
    "main_humidity": ("red", 30, "orange", 50, "green", 80, "blue"),
    "wind_speed": ("green", 5, "yellow", 10, "orange", 15, "red"),
    "main_pressure": ("blue", 1010, "green", 1020, "yellow"),
    "visibility": ("red", 1000, "orange", 5000, "yellow", 8000, "green"),
    "clouds_all": ("green", 25, "yellow", 50, "orange", 75, "blue"),
    "wind_deg": ("blue", 90, "green", 180, "yellow", 270, "orange"),
}

# Thresholds for the per-governorate gauges, keyed by column.
GAUGE_THRESHOLDS = {
    "main_temp": ("blue", 15, "green", 25, "yellow", 35, "orange", 40, "red"),
    "main_humidity": ("red", 30, "orange", 50, "yellow", 70, "green"),
    "main_pressure": ("green", 1000, "yellow", 1020, "red"),
    "wind_speed": ("green", 5, "yellow", 10, "orange", 15, "red"),
}

# Chart thresholds for temperature (degrees Celsius), latency (seconds) and reading count per partition.
TEMPERATURE_TREND_THRESHOLDS = ("blue", 25, "orange", 35, "red")
LATENCY_THRESHOLDS = ("green", 5, "yellow", 10, "red")
PARTITION_LOAD_THRESHOLDS = ("green", 100, "yellow", 200, "red")
