"""Service, device and medication requests."""

from pyspark.sql import DataFrame

from cohortflow.functions.moments import Moment
from cohortflow.operators.times import with_moment
from cohortflow.sources.store import IDENTITY_COLUMNS, ClinicalStore

AUTHORED = Moment.column("authored")


def get_requests(
    store: ClinicalStore, resource_type: str, *valuesets: str
) -> DataFrame:
    """Return requests of one type in any of the value sets, parsing `authored_on` into `authored`."""
    return with_moment(
        store.retrieve(resource_type, *valuesets), "authored", "authored_on"
    )


def get_orders(store: ClinicalStore, resource_type: str, *valuesets: str) -> DataFrame:
    """Return requests whose intent is `order`, excluding plans and proposals."""
    return get_requests(store, resource_type, *valuesets).where("intent = 'order'")


def resolve_prescribed_drugs(
    store: ClinicalStore, prescriptions: DataFrame
) -> DataFrame:
    """Return each prescription's `drug` concept and its `origin`: inline, referenced or unresolved."""
    prescriptions = store.once(prescriptions, "code", "medication_reference")
    medications = store.retrieve("Medication")
    resolved = store.resolve(
        prescriptions, "medication_reference", medications, "medication", "code"
    )
    return resolved.selectExpr(
        *IDENTITY_COLUMNS,
        """CASE WHEN code IS NOT NULL THEN 'inline'
            WHEN medication IS NOT NULL THEN 'referenced' ELSE 'unresolved' END AS origin""",
        "coalesce(code, medication.code) AS drug",
    )
