"""Edge-case rows for every input table. All names, places and malformed texts are synthetic.

Values are sampled from small pools, so that nulls, ties, duplicates, chains and cycles all occur.
"""

import random
from datetime import datetime, timedelta

NUMBERS = [
    None,
    "",
    "  ",
    "7",
    " 7 ",
    "07",
    "70",
    "7\n",
    "\t7",
    "7.0",
    "TMP-7",
    "tmp-7",
    "٧",
]
NUMBERS += [str(number) for number in range(100, 160)] + ["99999999999"] * 25
FAMILIES = [
    None,
    "",
    " ",
    "Véro",
    " VERO ",
    "vero",
    "Verro",
    "Ver  o",
    "Véro",
    "\tVéro",
]
FAMILIES += ["Weiß", "d'Œuf-Ñu", "Жук", "Véro ", 'Le "Grand", fils\\']
GIVEN = [
    None,
    "",
    "[]",
    "[null]",
    '[" "]',
    '["Élo"]',
    '[" elo ","ZAN ur"]',
    '["Ela","Bo"]',
    "Élo",
]
GIVEN += [
    '["ÉLO-ZAN"]',
    '[null,"Bo"]',
    "[1,true]",
    '["Élo"',
    '{"a":1}',
    '["\\u00c9lo"]',
    "['Élo']",
]
GIVEN += ['["Élo"] x', '["a,b","c\\"d"]', '[""]']
DAYS = [
    "2019-12-31",
    "31/12/2019",
    "01-01-2020",
    "2020/01/02",
    "2020-02-29",
    "2025-12-31",
]
DAYS += [
    "2026-01-01",
    "2026-01-02",
    "1900-01-01",
    "2099-12-31",
    "2004-06-30",
    "1582-10-10",
]
DATES = DAYS * 2 + [
    None,
    "",
    " 2020-01-01",
    "2021-02-29",
    "2020-1-1",
    "2020-01/01",
    "hier",
]
END_DATES = DATES + [None] * 30
GENDERS = [
    None,
    "",
    "M",
    " h ",
    "Homme",
    "1",
    "f",
    "FEMALE",
    "2",
    "I",
    "Masculin",
    "\tM",
]
STATUSES = [None, "ACTIF", "DEPRECIE", " déprécié ", "Déprécie", "fusionné"]
LINES = [
    None,
    " ",
    "1 rue Haute",
    " 1 rue Haute",
    "1 R. HAUTE",
    "1, r-haute",
    "2 bd. Léo",
    ". , -",
]
LINES += ['3 "Le Clos"\nbât. B', "4 av\\bas\r\nétage 2", "# 5 all all"]
CODES = [None, "", "00100", " 00100", "00200", "00300", "0010", "00 100", "AB1 2CD"]
TOWNS = [
    None,
    "",
    "Éval-sur-Zé",
    "EVAL-SUR-ZE",
    "Eval sur Ze",
    "Orbe",
    "Orbé  bas",
    "Orba",
    "Ulm",
]
COUNTRIES = [None, "", "Valdorie", " VALDORIE", "Ostrie"]
ADDRESS_TYPES = [None, "principale", "Ancienne", "old", "secondaire"]
ANSWERS = [None, "", "O", " oui", "Opposée", "TRUE", "n", "Non", "0", "peut-être"]

# Files covering every known formatting error from upstream senders.
FILES = [
    ("patients", ""),
    ("patients", "ipp,nom_naissance,"),
    (
        "patients",
        '\ufeffnom_usuel,ipp,prenoms,\r\n"Véro, ""V""",101,"[""Élo""]",\r\n\r\nX,',
    ),
    (
        "identifiants_ipp",
        "ipp,statut,ipp_principal,date_modification\n102,DEPRECIE,7,2099-01-01\n",
    ),
    (
        "identifiants_ipp",
        "\n\nipp,statut,ipp_principal,site\n103,DEPRECIE,990\n104,ACTIF,,a,b\n",
    ),
    (
        "adresses",
        '"ipp","ligne_adresse","ipp"\n"105","1 rue\r\n\nHaute","106"\n106, 2 rue\\ ,""\n',
    ),
    (
        "opposition_recherche",
        "ipp,opposition,date_recueil\n107,O,2100-01-01\n,N,\n   \n,,\n",
    ),
    (
        "opposition_recherche",
        "ipp,opposition,date_recueil\n107,O,2100-01-01\n,N,\n   \n,,\n",
    ),
    ("opposition_recherche", "IPP,opposition,ipp\n1,N,108"),
    ("invoices", "ipp,amount\n101,12\n"),
]

_OURS = '{"system":"https://hospital.example/identifiers/ipp","value":" 101 "}'
_NAME = '"name":[{"use":"usual","family":"X"},{"use":"official","family":"véro","given":["ÉLO"]}]'
DOCUMENTS = [
    "",
    "null",
    "[]",
    "{}",
    '{"resourceType":"Patient"',
    '{"resourceType":"Patient","id":"a"} x',
    '{"resourceType":"patient","id":"a"}',
    '{"resourceType":"Patient","id":null}',
    '{"resourceType":"Patient","id":12,"active":"yes","name":"Véro","address":{"city":"Orbe"}}',
    f' {{"id":"a","resourceType":"Patient",{_NAME},"birthDate":"31/12/2019","more":{{"x":[1]}}}}',
    f'{{"resourceType":"Patient","id":"b","identifier":[{{"value":"1"}},{_OURS}],"active":false,'
    '"address":[{"line":["1 RUE  haute"],"postalCode":" 00100"},{"line":[]},{"line":["9 pl Q"]}]}',
]

PLACES = [
    ("00100", "Éval-sur-Zé"),
    ("00200", "Orbe"),
    ("00200", "ORBE"),
    ("00200", "Orbo"),
]

_FIRST_ID = 10**9


def generate_edge_case_tables(seed=1, num_rows=300):
    """Generate rows for each table, with ids that do not collide with other test data."""
    choice = random.Random(seed).choice

    def sample_rows(*pools):
        rows = [tuple(choice(pool) for pool in pools) for _ in range(num_rows)]
        return rows + rows[:10]

    def add_ids(rows):
        return [(_FIRST_ID + index, *row) for index, row in enumerate(rows)]

    start = datetime(2026, 1, 9, 23)
    timestamps = [
        start + timedelta(seconds=n) for n in (0, 1, 3599.5, 3600, 3600.25, 10**6)
    ]
    patient_pools = (
        NUMBERS,
        FAMILIES,
        FAMILIES,
        GIVEN,
        DATES,
        GENDERS,
        END_DATES,
        END_DATES,
    )
    messages = add_ids(
        sample_rows(
            timestamps,
            timestamps,
            [None, "nord"],
            ["upsert"] * 4 + ["delete"],
            *patient_pools,
        )
    )
    return {
        "patients": sample_rows(*patient_pools),
        "identifiants_ipp": sample_rows(NUMBERS, STATUSES, NUMBERS, DATES)[
            : num_rows // 3
        ],
        "adresses": sample_rows(
            NUMBERS, LINES, CODES, TOWNS, COUNTRIES, ADDRESS_TYPES, DATES, END_DATES
        ),
        "opposition_recherche": sample_rows(NUMBERS, ANSWERS, DATES),
        "extract_files": add_ids(
            (name, choice(timestamps), text) for name, text in FILES
        ),
        "patient_updates": messages + messages[:20],
        "partner_documents": add_ids(
            (choice("xy"), choice(timestamps), text) for text in DOCUMENTS * 3
        ),
        "reviewed_pairs": add_ids(
            sample_rows(NUMBERS[1:], NUMBERS[1:], [None, True, False])[:30]
        ),
        "postal_directory": PLACES,
    }
