"""Map the short names used by criteria and measures to value set URLs and codes.

Clinical logic refers to names such as "pap-test" or "absent-cervix". A vocabulary binds those names
to one site's terminology, so the same measure runs on differently coded data.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from cohortflow.functions.concepts import Code


@dataclass(frozen=True)
class Vocabulary:
    valueset_prefix: str
    codes: Mapping[str, Code]
    race_extension: str
    ethnicity_extension: str
    quality_extension_prefix: str
    base_extension_prefix: str
    valueset_ids: Mapping[str, str] = field(default_factory=dict)

    def valueset_url(self, name: str) -> str:
        """Return a value set's URL. Unmapped names are used as IDs; URLs are returned unchanged."""
        return (
            name
            if ":" in name
            else self.valueset_prefix + self.valueset_ids.get(name, name)
        )


# Terminology for synthetic records, under the reserved example domain.
EXAMPLE_VOCABULARY = Vocabulary(
    valueset_prefix="http://terms.example/vs/",
    codes={
        "absent-cervix": Code("http://terms.example/cs/clinical-ext", "K7001"),
        "discharge-to-home-hospice": Code(
            "http://terms.example/cs/clinical-ext", "K7002"
        ),
        "discharge-to-facility-hospice": Code(
            "http://terms.example/cs/clinical-ext", "K7003"
        ),
        "condition-active": Code(
            "http://terms.example/cs/condition-clinical", "active"
        ),
        "allergy-active": Code("http://terms.example/cs/allergy-clinical", "active"),
        "allergy-confirmed": Code(
            "http://terms.example/cs/allergy-verification", "confirmed"
        ),
        "allergy-unconfirmed": Code(
            "http://terms.example/cs/allergy-verification", "unconfirmed"
        ),
        "request-community": Code(
            "http://terms.example/cs/request-category", "community"
        ),
        "request-discharge": Code(
            "http://terms.example/cs/request-category", "discharge"
        ),
    },
    race_extension="http://profiles.example/core/race",
    ethnicity_extension="http://profiles.example/core/ethnicity",
    quality_extension_prefix="http://profiles.example/quality/",
    base_extension_prefix="http://profiles.example/base/",
)

_SNOMED_US = "http://snomed.info/sct/731000124108"
_HL7 = "http://terminology.hl7.org/CodeSystem"

# Public US terminology for the 2019 quality measures: National Library of Medicine value set
# OIDs, SNOMED CT and HL7 codes, and the US Core and QI-Core extensions.
US_VOCABULARY = Vocabulary(
    valueset_prefix="http://cts.nlm.nih.gov/fhir/ValueSet/",
    valueset_ids={
        "acute-inpatient": "2.16.840.1.113883.3.464.1003.101.12.1083",
        "acute-transfer": "2.16.840.1.113883.3.117.1.7.1.87",
        "advanced-illness": "2.16.840.1.113883.3.464.1003.110.12.1082",
        "comfort-measures": "1.3.6.1.4.1.33895.1.3.0.45",
        "dementia-medication": "2.16.840.1.113883.3.464.1003.196.12.1510",
        "ed-care": "2.16.840.1.113883.3.464.1003.101.12.1085",
        "ed-visit": "2.16.840.1.113883.3.117.1.7.1.292",
        "expired": "2.16.840.1.113883.3.117.1.7.1.309",
        "facility-hospice": "2.16.840.1.113883.3.117.1.7.1.207",
        "frailty-device": "2.16.840.1.113883.3.464.1003.118.12.1300",
        "frailty-diagnosis": "2.16.840.1.113883.3.464.1003.113.12.1074",
        "frailty-encounter": "2.16.840.1.113883.3.464.1003.101.12.1088",
        "frailty-symptom": "2.16.840.1.113883.3.464.1003.113.12.1075",
        "hemorrhagic-stroke": "2.16.840.1.113883.3.117.1.7.1.212",
        "home-care": "2.16.840.1.113883.3.464.1003.101.12.1016",
        "home-hospice": "2.16.840.1.113883.3.117.1.7.1.209",
        "hospice-care": "2.16.840.1.113762.1.4.1108.15",
        "hpv-test": "2.16.840.1.113883.3.464.1003.110.12.1059",
        "hysterectomy": "2.16.840.1.113883.3.464.1003.198.12.1014",
        "icu": "2.16.840.1.113762.1.4.1110.23",
        "inpatient": "2.16.840.1.113883.3.666.5.307",
        "ischemic-stroke": "2.16.840.1.113883.3.117.1.7.1.247",
        "ldl": "2.16.840.1.113883.3.117.1.7.1.215",
        "left-against-advice": "2.16.840.1.113883.3.117.1.7.1.308",
        "medical-reason": "2.16.840.1.113883.3.117.1.7.1.473",
        "non-elective-inpatient": "2.16.840.1.113883.3.117.1.7.1.424",
        "nonacute-inpatient": "2.16.840.1.113883.3.464.1003.101.12.1084",
        "nursing-facility": "2.16.840.1.113883.3.464.1003.101.12.1012",
        "observation-care": "2.16.840.1.113883.3.464.1003.101.12.1086",
        "observation-services": "2.16.840.1.113762.1.4.1111.143",
        "office-visit": "2.16.840.1.113883.3.464.1003.101.12.1001",
        "outpatient": "2.16.840.1.113883.3.464.1003.101.12.1087",
        "pap-test": "2.16.840.1.113883.3.464.1003.108.12.1017",
        "patient-refusal": "2.16.840.1.113883.3.117.1.7.1.93",
        "payer": "2.16.840.1.114222.4.11.3591",
        "preventive-established": "2.16.840.1.113883.3.464.1003.101.12.1025",
        "preventive-initial": "2.16.840.1.113883.3.464.1003.101.12.1023",
        "residential-care": "2.16.840.1.113883.3.464.1003.101.12.1014",
        "statin": "2.16.840.1.113762.1.4.1110.19",
        "statin-allergen": "2.16.840.1.113883.3.117.1.7.1.423",
        "wellness-visit": "2.16.840.1.113883.3.526.3.1240",
    },
    codes={
        "absent-cervix": Code(_SNOMED_US, "37687000"),
        "discharge-to-home-hospice": Code(_SNOMED_US, "428361000124107"),
        "discharge-to-facility-hospice": Code(_SNOMED_US, "428371000124100"),
        "condition-active": Code(f"{_HL7}/condition-clinical", "active"),
        "allergy-active": Code(f"{_HL7}/allergyintolerance-clinical", "active"),
        "allergy-confirmed": Code(
            f"{_HL7}/allergyintolerance-verification", "confirmed"
        ),
        "allergy-unconfirmed": Code(
            f"{_HL7}/allergyintolerance-verification", "unconfirmed"
        ),
        "request-community": Code(f"{_HL7}/medicationrequest-category", "community"),
        "request-discharge": Code(f"{_HL7}/medicationrequest-category", "discharge"),
    },
    race_extension="http://hl7.org/fhir/us/core/StructureDefinition/us-core-race",
    ethnicity_extension="http://hl7.org/fhir/us/core/StructureDefinition/us-core-ethnicity",
    quality_extension_prefix="http://hl7.org/fhir/us/qicore/StructureDefinition/",
    base_extension_prefix="http://hl7.org/fhir/StructureDefinition/",
)

VOCABULARIES = {"example": EXAMPLE_VOCABULARY, "us": US_VOCABULARY}
