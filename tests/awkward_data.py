"""Small edge-case tables with nulls, duplicates, ties, malformed values and a skewed patient key.

All records and malformed lines are synthetic test data.
"""

import json
import random
from datetime import date, timedelta

from tests.support import BASE_TIMESTAMP

PATIENT_IDS = [f"p{number:02d}" for number in range(40)] + ["", "Ünal", "😀", "～"]
INVALID_DATES = [
    None,
    "2020",
    "2020-06",
    "2020-13",
    "2021-02-30",
    "2021-6-1",
    "06/01/2021",
    "unknown",
    " 2021-01-1",
    "٢٠٢١-01-01",
    "0000-01-01",
    "0001-01-01",
    "1900-01-01",
    "2099-12-31",
]
DIAGNOSES = [
    "Type 2 diabetes",
    "PREDIABETES",
    "Diabète",
    "Diabetic foot",
    "DİABETES",
    "Asthma",
    "asthma",
    "Asthma ",
    "",
    'Gout, "see\nnotes"',
    "Angina",
    "Zoster",
    "Émphysème",
    None,
]
LABS = [
    ("4548-4", "Hemoglobin A1c", "%", [3.9, 4.0, 5.2, 6.5, 7.13, 9.0, 9.1, 14.0, 14.1]),
    ("G-1", "Glucose", "mg/dL", [59.0, 60.0, 101.7, 183.3, 400.0, 401.0]),
    ("C-1", "Creatinine", "mg/dL", [0.39, 0.4, 0.8, 1.2, 1.19, 5.0]),
    ("H-1", "Hemoglobin", "g/dL", [6.9, 7.0, 11.3, 13.1, 18.0]),
    ("B-1", "BUN", "mg/dL", [5.0, 17.0, 81.0]),
]
STATUSES = [
    "final",
    "final",
    "preliminary",
    "preliminary",
    "amended",
    "entered-in-error",
    None,
]
MALFORMED_LINES = [
    None,
    "",
    " \t ",
    "null",
    "[]",
    "7",
    "not json",
    '{"resourceType":"Bundle","entry":[{"resou',
    '{"resourceType":"Bundle"}',
    '{"resourceType":"Bundle","entry":{}}',
    '{"resourceType":"Bundle","entry":[]} trailing',
    '{"entry":[]}{"entry":[]}',
    '{"resourceType":"Other","entry":[{"resource":{"resourceType":"Patient","id":"p01"}}]}',
    '[{"resourceType":"Bundle","entry":[{"resource":{"resourceType":"Patient","id":"p02"}}]}]',
]
MALFORMED_ENTRIES = [
    None,
    5,
    "text",
    [],
    {},
    {"resource": None},
    {"resource": "text"},
    {"resource": {"id": "x"}},
    {"resource": {"resourceType": "patient", "id": "p03"}},
    {
        "resource": {
            "resourceType": "Location",
            "address": {"postalCode": "1"},
            "open": True,
            "beds": 3,
        }
    },
]


class EdgeCaseGenerator(random.Random):
    def sometimes(self, value, *alternatives, chance=0.1):
        return self.choice(alternatives or [None]) if self.random() < chance else value

    def patient_id(self):
        skewed_id = self.sometimes(self.choice(PATIENT_IDS), "p00", chance=1 / 3)
        return self.sometimes(skewed_id, None, "ghost", "P01")

    def record_id(self, prefix, count):
        return self.sometimes(
            f"{prefix}{self.randrange(count)}", None, f"{prefix}0", chance=0.15
        )

    def day(self):
        start = self.choice(
            [date(2014, 12, 20), date(2022, 12, 25), date(2023, 12, 20)]
        )
        offset = self.choice(
            [0, 0, 1, 7, 8, 30, 31, 61, 364, 365, 366, self.randrange(380)]
        )
        return self.sometimes(
            str(start + timedelta(offset)), *INVALID_DATES, chance=0.15
        )

    def patient(self):
        birth_date = f"{self.choice([1920, 1950, 1980, 2023])}-0{self.randint(1, 3)}-15"
        return {
            "patient_id": self.sometimes(
                self.choice(PATIENT_IDS), None, "p00", "p00", chance=0.3
            ),
            "gender": self.sometimes(
                self.choice(["female", "male"]), None, "Female", chance=0.2
            ),
            "birth_date": self.sometimes(birth_date, *INVALID_DATES, chance=0.2),
            "race": self.choice(["white", "asian", "", None]),
            "postal_code": self.choice(["01234", "01299", "01234-1", "99", None]),
        }

    def condition(self):
        return {
            "condition_id": self.record_id("c", 900),
            "patient_id": self.patient_id(),
            "snomed_code": self.sometimes(f"s{self.randrange(9)}", None, "LOCAL", ""),
            "condition_display": self.choice(DIAGNOSES),
            "onset_date": self.day(),
            "clinical_status": self.choice(["active", "resolved", None]),
        }

    def encounter(self):
        classes = [
            "emergency",
            "emergency",
            "inpatient",
            "ambulatory",
            "wellness",
            "EMER",
            None,
        ]
        return {
            "encounter_id": self.record_id("e", 900),
            "patient_id": self.patient_id(),
            "encounter_class": self.choice(classes),
            "encounter_start": self.day(),
            "status": self.choice(["finished", "cancelled", None]),
        }

    def observation(self, ids=4000):
        code, label, unit, values = self.choice(LABS)
        return {
            "observation_id": self.record_id("o", ids),
            "patient_id": self.patient_id(),
            "encounter_id": self.record_id("e", 900),
            "loinc_code": self.sometimes(code, None, "LOCAL", "4548-4"),
            "lab_display": self.sometimes(
                label, None, label.upper(), "BUN/creatinine", "Glucose"
            ),
            "value": self.sometimes(
                self.choice(values), None, float("nan"), 0.0, -0.0, 999.0
            ),
            "unit": self.sometimes(unit, None, "mmol/L", unit.upper()),
            "effective_date": self.day(),
            "status": self.choice(STATUSES),
        }

    def instant(self):
        return BASE_TIMESTAMP + timedelta(
            hours=12 * self.randrange(8), microseconds=self.choice([0, 0, 1])
        )

    def message(self, number):
        return {
            "message_id": number,
            "source_site": self.choice(["north", "north", "south"]),
            "issued_at": self.instant(),
            "received_at": self.instant(),
            **self.observation(ids=150),
        }

    def mangled(self, value):
        """Return a copy of the JSON value with members randomly dropped, nulled or changed in type."""
        if isinstance(value, list):
            return self.sometimes(
                [self.mangled(item) for item in value], [], {}, chance=0.05
            )
        if not isinstance(value, dict):
            return None if value != value else value
        fields = {
            key: self.mangled(item)
            for key, item in value.items()
            if self.random() > 0.03
        }
        return self.sometimes(fields, None, [fields], "text", chance=0.04)

    def link(self, resource_type, target_id):
        templates = (
            ["{}/{}"] * 4 + ["urn:{}:{}"] * 2 + ["http://x/{}/{}/_history/2", "{}/"]
        )
        return {
            "reference": target_id
            and self.choice(templates).format(resource_type, target_id)
        }

    def resource(self):
        resource_type = self.choice(
            ["Patient", "Condition", "Encounter", "Observation"]
        )
        row = getattr(self, resource_type.lower())()
        resource_id, *_ = row.values()
        subject = self.link("Patient", row["patient_id"])
        timestamp = self.sometimes(f"{self.day()}T23:30:00-05:00", "", "2020", None)
        if resource_type == "Patient":
            extensions = [
                {"valueString": "no url"},
                {"url": "a/Race", "valueString": "upper"},
            ]
            extensions += [
                {"url": "brace"},
                {"url": "x-race", "valueString": row["race"]},
            ]
            fields = {
                "gender": row["gender"],
                "birthDate": self.choice(["1980-01-15T00:00:00Z", row["birth_date"]]),
                "extension": self.sample(extensions, 3),
                "address": [
                    {"postalCode": row["postal_code"]},
                    {"postalCode": "second"},
                ],
            }
            fields = self.sometimes(fields, {"gender": "female"}, chance=0.5)
        elif resource_type == "Condition":
            coding = [
                {"code": row["snomed_code"], "display": row["condition_display"]},
                {"code": "2"},
            ]
            fields = {
                "subject": subject,
                "code": {"coding": coding},
                "onsetDateTime": timestamp,
                "clinicalStatus": {"coding": [{"code": row["clinical_status"]}]},
            }
        elif resource_type == "Encounter":
            fields = {
                "subject": subject,
                "class": {"code": row["encounter_class"]},
                "period": {"start": timestamp},
                "status": row["status"],
            }
        else:
            value = self.sometimes(row["value"], "7.2", True, 7, 1e-7, chance=0.3)
            fields = {
                "subject": subject,
                "encounter": self.link("Encounter", row["encounter_id"]),
                "code": {
                    "coding": [
                        {"code": row["loinc_code"], "display": row["lab_display"]}
                    ]
                },
                "valueQuantity": {"value": value, "unit": row["unit"]},
                "effectiveDateTime": timestamp,
                "status": row["status"],
                "contained": [{"resourceType": "Patient", "id": "inner"}],
            }
        resource = self.mangled(
            {"resourceType": resource_type, "id": resource_id, **fields}
        )
        return {
            "fullUrl": f"urn:{resource_type}:{self.sometimes(resource_id, 'p00', 'e0', chance=0.3)}",
            "resource": resource,
        }

    def payload(self, indent=None):
        entries = [
            self.sometimes(self.resource(), *MALFORMED_ENTRIES)
            for _ in range(self.randint(1, 14))
        ]
        bundle = {"resourceType": "Bundle", "entry": entries}
        return json.dumps(bundle, indent=indent, ensure_ascii=self.random() < 0.5)

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10) + [rows[0]] * 15
        self.shuffle(rows)
        return rows


def tables(seed):
    """Generate rows for every declared table, keyed by table name."""
    generator = EdgeCaseGenerator(seed)
    payloads = (
        generator.with_copies([generator.payload() for _ in range(110)])
        + MALFORMED_LINES
    )
    documents = [
        generator.payload(indent=1).replace("\n", generator.choice(["\n", "\r\n"]))
        for _ in range(30)
    ]
    documents += [text for text in MALFORMED_LINES if text is not None]
    chain = generator.sample(range(100, 160), 60)
    links = [(f"x{a}", f"x{b}") for a, b in zip(chain, chain[1:])]
    links += [("p20", f"{generator.choice('az')}{number}") for number in range(30)]
    links += [
        (
            generator.choice(PATIENT_IDS),
            generator.sometimes(generator.choice(PATIENT_IDS)),
        )
        for _ in range(15)
    ]
    links += [("p30", "p30"), ("alone", None), ("p31", "p32"), ("p32", "p31")]
    parents = [
        ("s1", "s0"),
        ("s2", "s0"),
        ("s3", "s1"),
        ("s3", "s2"),
        ("s0", None),
        ("s4", "s5"),
    ]
    parents += [("s5", "s4"), ("s6", "s6"), ("unused", "s3"), ("s7", "d0")]
    parents += [(f"d{depth}", f"d{depth + 1}") for depth in range(10)]
    catalog = [
        (code, unit, label, values[1], values[-2], unit, 1.0)
        for code, label, unit, values in LABS
    ]
    catalog.append(("G-1", "mmol/L", "Glucose", 3.3, 102.0, "mg/dL", 18.016))
    catalog_columns = (
        "loinc_code unit lab_name low_limit high_limit standard_unit factor".split()
    )
    return {
        "patients": generator.with_copies([generator.patient() for _ in range(70)]),
        "conditions": generator.with_copies(
            [generator.condition() for _ in range(300)]
        ),
        "encounters": generator.with_copies(
            [generator.encounter() for _ in range(600)]
        ),
        "observations": generator.with_copies(
            [generator.observation() for _ in range(2000)]
        ),
        "lab_feed": generator.with_copies(
            [generator.message(number) for number in range(600)]
        ),
        "bundle_lines": [
            {
                "line_id": number,
                "source_site": generator.choice(["north", "north", "south"]),
                "received_at": generator.instant(),
                "payload": payload,
            }
            for number, payload in enumerate(payloads)
        ],
        "bundle_files": [
            {"file_name": f"_file {number}.json", "payload": text}
            for number, text in enumerate(documents)
        ],
        "patient_links": [
            {"link_id": number, "patient_id": a, "other_patient_id": b}
            for number, (a, b) in enumerate(links)
        ],
        "lab_catalog": [dict(zip(catalog_columns, row)) for row in catalog],
        "condition_concepts": [
            {"snomed_code": code, "concept_name": code, "parent_code": parent}
            for code, parent in parents
        ],
    }
