"""Spanish labels, valid ranges, cue phrases and code maps used by the operators.

Operators take these as parameters; the values here are the defaults of the
labour-statistics sources the library was built for.
"""

# Spanish month abbreviations, January to December, as used in bulletin and workbook names.
MONTH_ABBREVIATIONS = ["ene", "feb", "mar", "abr", "may", "jun", "jul", "ago", "sep", "oct", "nov", "dic"]

# Inclusive valid ranges, in percent, of unemployment (TD), employment (TO) and participation (TGP) rates.
RATE_RANGES = {
    "tasa_desocupacion": (5.0, 25.0),
    "tasa_ocupacion": (45.0, 70.0),
    "tasa_global_participacion": (55.0, 80.0),
}
RATE_COLUMNS = tuple(RATE_RANGES)

# Cue phrases that precede each rate in bulletin prose.  A space means one or
# more whitespace characters and "ó" may also be written "o"; matching ignores case.
PROSE_CUES = {
    "tasa_desocupacion": "(desocupación|desempleo) del total nacional fue ",
    "tasa_global_participacion": "participación se ubicó en ",
    "tasa_ocupacion": "tasa de ocupación (fue|en) ",
}
# A bulletin figure: one or two digits, a comma or point, and one digit.
RATE_NUMBER = r"[0-9]{1,2}[.,][0-9]"
# Label of the national total row in bulletin tables.
TABLE_TOTAL_LABEL = r"total\s*nacional"
# Bulletin file names: prefix, three-letter month, four-digit year, extension.
BULLETIN_NAME = r"(?i)^bol-geih-([a-z]{3})([0-9]{4})\.pdf"

# Survey code maps.
SEX_CODES = {1: "Hombre", 2: "Mujer"}
ZONE_CODES = {1: "Cabecera", 2: "Resto"}
UNKNOWN_CODE = "Sin dato"
# Age bands, inclusive; the last band is open-ended.
AGE_BANDS = [("15-28", 15, 28), ("29-45", 29, 45), ("46-65+", 46, None)]
SURVEY_YEARS = (2024, 2025)

# Allowed extensions per landing-area source folder.
SOURCE_EXTENSIONS = {
    "sena": [".csv"],
    "boletines": [".pdf"],
    "geih": [".zip", ".csv", ".sav", ".dta"],
    "informalidad": [".xlsx", ".csv", ".xls"],
}
# Columns every enrolment CSV must carry.
ENROLMENT_REQUIRED_COLUMNS = ["nombre_de_la_ocupaci_n", "n_mero_de_inscritos_2019", "n_mero_de_inscritos_2020"]
MIN_BULLETIN_BYTES = 50_000
MAX_NULL_PCT = 20.0

# Link targets that mark a downloadable data file, and labels of the survey modules to fetch.
LINK_TARGET_FRAGMENTS = [".zip", ".csv", ".sav", ".dta", "/download"]
MODULE_KEYWORDS = ["caracteristicas", "ocupados", "desocupados", "inactivos", "fuerza de trabajo", "vivienda"]
DATA_FILE_SUFFIXES = [".zip", ".csv", ".sav", ".dta"]

# Holt-Winters defaults: season length, parameter grid, horizon and band multiplier.
SEASON_LENGTH = 12
HW_ALPHAS = [0.1, 0.3, 0.5, 0.7, 0.9]
HW_BETAS = [0.0, 0.1, 0.3]
HW_GAMMAS = [0.0, 0.1, 0.3]
HORIZON = 6
Z_90 = 1.645
MAE_LIMIT = 1.0
RMSE_LIMIT = 1.5

# Warehouse calendar span.
CALENDAR_FIRST_YEAR = 2010
CALENDAR_LAST_YEAR = 2026

# Aggregate rows of the city dimension (they carry no coordinates).
CITY_AGGREGATES = ["Total nacional", "23 ciudades y A.M.", "13 ciudades y A.M."]
