"""Code book of the registry: concept ids, encounter and identifier types, tags.

These values are fixed by the clinical dictionary that produced the data; the
reports select and decode rows with them.
"""

# Encounter types.
ENC_BIRTH_REGISTRATION = 1
ENC_GROWTH_MONITORING = 2
ENC_VACCINATION = 4
ENC_OTHER = 8

# Patient identifier types: child register id and mother id.
ID_CHILD_REGISTER = 17
ID_MOTHER = 18

# Person attribute types: register card number and photo file name.
ATTR_REGISTER_CARD = 20
ATTR_PHOTO = 29

# Location tags: province, district, health facility, zone, village.
TAG_PROVINCE = 6
TAG_DISTRICT = 3
TAG_HEALTH_FACILITY = 4
TAG_ZONE = 5
TAG_VILLAGE = 2

# Registration concepts.
CONCEPT_FIRST_SEEN = 163260
CONCEPT_PLACE_OF_BIRTH = 1572
CONCEPT_HIV_EXPOSURE = 1396
CONCEPT_BIRTH_FACILITY = 163531
CONCEPT_OTHER_FACILITY = 160632
CONCEPT_OUTSIDE_CATCHMENT = 160636

# Measurement concepts and answers.
CONCEPT_WEIGHT = 5089
CONCEPT_Z_SCORE = 162584
CONCEPT_VITAMIN_A = 161534
CONCEPT_MEBENDAZOLE = 159922
ANSWER_YES = 1065
ANSWER_HIV_POSITIVE = 703
ANSWER_HIV_NEGATIVE = 664

# Members of a dose group: the date given and the dose sequence number.
CONCEPT_DATE_GIVEN = 1410
CONCEPT_DOSE_NUMBER = 1418

# Antigen concepts and the short antigen names used in dose records.
ANTIGENS = {
    886: "bcg",
    783: "opv",
    162342: "pcv",
    1685: "penta",
    159698: "rota",
    36: "measles",
    162586: "mr",
}

# Doses the clinical encounter report flags, as (flag column, antigen, dose number), in report order.
ENCOUNTER_DOSE_FLAGS = [
    ("bcg1", "bcg", 1), ("opv0", "opv", 0), ("opv1", "opv", 1), ("pcv1", "pcv", 1),
    ("penta1", "penta", 1), ("rota1", "rota", 1), ("opv2", "opv", 2), ("pcv2", "pcv", 2),
    ("penta2", "penta", 2), ("rota2", "rota", 2), ("opv3", "opv", 3), ("pcv3", "pcv", 3),
    ("penta3", "penta", 3), ("measles1", "measles", 1), ("mr1", "mr", 1), ("opv4", "opv", 4),
    ("measles2", "measles", 2), ("mr2", "mr", 2), ("bcg2", "bcg", 2),
]

# Vaccine form fields of the document visit report, in report order, with their flag column.
VISIT_DOSE_FIELDS = [
    ("bcg", "bcg_1"), ("opv_0", "opv_0"), ("opv_1", "opv_1"), ("pcv_1", "pcv_1"),
    ("penta_1", "pentavalent_1"), ("rota_1", "rota_1"), ("opv_2", "opv_2"), ("pcv_2", "pcv_2"),
    ("penta_2", "pentavalent_2"), ("rota_2", "rota_2"), ("opv_3", "opv_3"), ("pcv_3", "pcv_3"),
    ("penta_3", "pentavalent_3"), ("measles_1", "measles_1"), ("mr_1", "mr_1"), ("opv_4", "opv_4"),
    ("measles_2", "measles_2"), ("mr_2", "mr_2"), ("bcg_2", "bcg_2"),
]

# Recurring-service form-field prefixes and the flag each sets.
RECURRING_FIELDS = [("vit_a", "vitamin_a"), ("deworming_", "mebendezol"), ("itn_", "itn")]

# Coded answers in documents are a concept id right-padded with 'A' to 36 characters.
CODE_WIDTH = 36


def padded_code(concept_id: int) -> str:
    """Document spelling of a coded answer, e.g. 703 -> '703AAA…' (36 characters)."""
    text = str(concept_id)
    return text + "A" * (CODE_WIDTH - len(text))


# Stock vaccine type ids and their display names; anything else is 'other'.
STOCK_VACCINES = {"1": "BCG", "2": "OPV", "3": "Penta", "4": "PCV", "5": "Rota", "6": "M/MR"}

# Demo account excluded from reports: its login, provider id and person id.
DEMO_USERNAME = "biddemo"
DEMO_PROVIDER_ID = 1
DEMO_PERSON_ID = 2

# Time zone of the stock clocks (fixed UTC+2, no daylight saving).
STOCK_TIME_ZONE = "Africa/Harare"
