"""Default parameters of the enrichment flow, gathered in one place."""

# Administrative columns removed on conversion, matched ignoring case. Names are given as the
# inspection network writes them; landed headers use lower case with underscores instead of
# spaces and hyphens, and both spellings are accepted.
DROP_COLUMNS = (
    "DMV Facility Number",
    "Registration Class",
    "Certified Inspector Number",
    "Data Entry Method",
    "NYMA Change",
    "NYMA",
    "Fuel Type Change",
    "Inspection Type",
    "No Registration Reason",
    "Inspection Expiration",
    "Advisory Message",
    "Warning Message",
    "Emissions Waiver Issued",
    "Gas Cap Result",
    "Gas Cap Replacement",
    "Ten-Day Extension Issued",
    "Initial Emission Result",
    "Overall Readiness Result",
    "On-Board Diagnostic Check Result",
    "Wheel Removed 1",
    "Wheel Removed 2",
    "Wheel Removed 3",
    "Wheel Removed 4",
    "Vehicle Transmission Type",
    "Inspection Test Type",
    "Model Year Change",
)

# Columns the landing process adds to every line; they are not part of the CSV content.
LANDING_COLUMNS = ("source_file", "landed_at")

# The four engine attributes of the stored mapping, in their stored order.
ATTRIBUTES = ("displacement_l", "cylinders", "horsepower", "fuel_type")
MAPPING_COLUMNS = ("vin_pattern",) + ATTRIBUTES

# Response fields of the decode service that feed the four attributes, in the same order.
RESPONSE_FIELDS = {
    "displacement_l": "DisplacementL",
    "cylinders": "EngineCylinders",
    "horsepower": "HorsePower",
    "fuel_type": "FuelTypePrimary",
}
# Catalog columns of the offline decoder that feed the four attributes.
CATALOG_FIELDS = {
    "displacement_l": "displacement_l",
    "cylinders": "engine_cylinders",
    "horsepower": "horse_power",
    "fuel_type": "fuel_type_primary",
}

BATCH_SIZE = 50  # keys per request to the decode service
MODEL_YEAR = "2024"  # model year appended to every token
LOOKUP_CAP = 1000  # default number of keys a capped run may send
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42
REQUEST_TIMEOUT_S = 20.0
DECODE_URL = "https://vpic.nhtsa.dot.gov/api/vehicles/DecodeVINValuesBatch/"
MAX_CLEANED_FILES = 10  # part files of the cleaned table
EXPORT_FILES = 1  # part files of the export
PREVIEW_ROWS = 10
