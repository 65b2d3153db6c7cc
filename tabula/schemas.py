"""Column roles of the two table families the library works on.

Delivery records are narrow: five coded or numeric features and a 0/1 label.
Press runs are wide: four identifying text columns, sixteen categorical
columns, nineteen process measurements and a text label, all loaded as text.
Jobs take these lists as defaults; every job also accepts its own lists, so
nothing here ties the library to one dataset.
"""

from __future__ import annotations

# Delivery records.
DELIVERY_KEY = "record_id"
DELIVERY_FEATURES = ["age", "delivery_number", "delivery_time", "blood_pressure", "heart_problem"]
DELIVERY_CODED = ["delivery_number", "delivery_time", "blood_pressure", "heart_problem"]
DELIVERY_TARGET = "caesarean"
DELIVERY_COLUMNS = [
    "record_id",
    "clinic_id",
    "recorded_at",
    *DELIVERY_FEATURES,
    DELIVERY_TARGET,
]
# Header line of the clinic CSV exports, and the declared type of each field.
DELIVERY_EXPORT_FIELDS = [
    ("record_id", "bigint"),
    ("age", "int"),
    ("delivery_number", "int"),
    ("delivery_time", "int"),
    ("blood_pressure", "int"),
    ("heart_problem", "int"),
    ("caesarean", "int"),
]
DELIVERY_EXPORT_HEADER = ",".join(name for name, _ in DELIVERY_EXPORT_FIELDS)

# Unlabelled delivery records arriving for scoring.
INTAKE_KEY = "intake_id"

# Press runs, in export order: identifying text, then categories, then measurements, then the label.
PRESS_KEY = "run_id"
PRESS_ID_COLUMNS = ["run_date", "cylinder_no", "customer", "job_number"]
PRESS_CATEGORICAL = [
    "grain_screened",
    "ink_color",
    "proof_on_ctd_ink",
    "blade_mfg",
    "cylinder_division",
    "paper_type",
    "ink_type",
    "direct_steam",
    "solvent_type",
    "type_on_cylinder",
    "press_type",
    "press",
    "unit_number",
    "cylinder_size",
    "paper_mill_location",
    "plating_tank",
]
PRESS_MEASUREMENTS = [
    "proof_cut",
    "viscosity",
    "caliper",
    "ink_temperature",
    "humidity",
    "roughness",
    "blade_pressure",
    "varnish_pct",
    "press_speed",
    "ink_pct",
    "solvent_pct",
    "esa_voltage",
    "esa_amperage",
    "wax",
    "hardener",
    "roller_durometer",
    "current_density",
    "anode_space_ratio",
    "chrome_content",
]
PRESS_TARGET = "band_type"
PRESS_FEATURES = PRESS_CATEGORICAL + PRESS_MEASUREMENTS
PRESS_TEXT_COLUMNS = PRESS_ID_COLUMNS + PRESS_FEATURES + [PRESS_TARGET]
PRESS_COLUMNS = [PRESS_KEY, *PRESS_TEXT_COLUMNS]

# The text that marks a missing value in press exports.
MISSING_MARKER = "?"
# Folded label values of press runs: a band defect occurred, or not.
PRESS_LABELS = ["band", "noband"]
