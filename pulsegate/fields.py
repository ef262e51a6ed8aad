"""Patient record columns, feature groups and allowed values for the screening form."""

PATIENT_ID = "patient_id"
LABEL = "heart_attack_risk"
BLOOD_PRESSURE = "blood_pressure"
COUNTRY = "country"

# Patient input columns, in schema order.
INPUT_COLUMNS = (
    "age",
    "sex",
    "cholesterol",
    "blood_pressure",
    "heart_rate",
    "diabetes",
    "family_history",
    "smoking",
    "obesity",
    "alcohol_consumption",
    "exercise_hours_per_week",
    "diet",
    "previous_heart_problems",
    "medication_use",
    "stress_level",
    "sedentary_hours_per_day",
    "income",
    "bmi",
    "triglycerides",
    "physical_activity_days_per_week",
    "sleep_hours_per_day",
    "country",
    "continent",
    "hemisphere",
)

# Features grouped by type, in feature vector order.
NUMERIC_INPUTS = (
    "age",
    "cholesterol",
    "heart_rate",
    "exercise_hours_per_week",
    "stress_level",
    "sedentary_hours_per_day",
    "income",
    "bmi",
    "triglycerides",
    "physical_activity_days_per_week",
    "sleep_hours_per_day",
)
PRESSURE_FEATURES = ("systolic_bp", "diastolic_bp")
NUMERIC_FEATURES = NUMERIC_INPUTS + PRESSURE_FEATURES
BINARY_FEATURES = (
    "diabetes",
    "family_history",
    "smoking",
    "obesity",
    "alcohol_consumption",
    "previous_heart_problems",
    "medication_use",
)
CATEGORICAL_FEATURES = ("sex", "diet", "country", "continent", "hemisphere")
GEOGRAPHIC_FEATURES = ("country", "continent", "hemisphere")
TEXT_INPUTS = (BLOOD_PRESSURE, *CATEGORICAL_FEATURES)

# Inclusive (min, max) range the form accepts for each numeric input.
FORM_BOUNDS = {
    "age": (1, 120),
    "cholesterol": (50, 600),
    "heart_rate": (20, 220),
    "bmi": (10, 60),
    "triglycerides": (10, 1500),
    "income": (0, 1_000_000),
    "exercise_hours_per_week": (0, 40),
    "physical_activity_days_per_week": (0, 7),
    "sleep_hours_per_day": (0, 24),
    "stress_level": (1, 10),
    "sedentary_hours_per_day": (0, 24),
}

# Allowed values for categorical form fields. Countries come from the `countries` table.
FORM_CHOICES = {
    "sex": ("Male", "Female"),
    "diet": ("Average", "Healthy", "Unhealthy"),
    "continent": (
        "Africa",
        "Asia",
        "Australia",
        "Europe",
        "North America",
        "South America",
    ),
    "hemisphere": ("Northern Hemisphere", "Southern Hemisphere"),
}

# Fallback values the form uses for unlisted countries.
DEFAULT_CONTINENT = "Asia"
DEFAULT_HEMISPHERE = "Northern Hemisphere"
