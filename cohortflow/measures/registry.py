"""Registry of built-in and user-defined measures, keyed by name and version."""

from __future__ import annotations

import importlib
import re
import runpy
from collections.abc import Iterable, Iterator

from cohortflow.measures import frailty, screening, statin
from cohortflow.plans.definitions import Measure

BUILT_IN_MEASURES = (screening.MEASURE, statin.MEASURE, frailty.MEASURE)


class MeasureRegistry:
    def __init__(self, measures: Iterable[Measure] = BUILT_IN_MEASURES):
        self._measures: dict[tuple[str, str], Measure] = {}
        for measure in measures:
            self.add(measure)

    def __iter__(self) -> Iterator[Measure]:
        return iter(self._measures.values())

    def add(self, measure: Measure) -> MeasureRegistry:
        if (
            self._measures.setdefault((measure.name, measure.version), measure)
            is not measure
        ):
            raise ValueError(
                f"{measure.name} version {measure.version} is defined twice"
            )
        return self

    def load(self, module_or_path: str) -> MeasureRegistry:
        """Register every `Measure` found in a Python module or `.py` file."""
        if module_or_path.endswith(".py"):
            namespace = runpy.run_path(module_or_path)
        else:
            namespace = vars(importlib.import_module(module_or_path))
        measures = [
            member for member in namespace.values() if isinstance(member, Measure)
        ]
        if not measures:
            raise LookupError(f"{module_or_path} defines no measure")
        for measure in measures:
            self.add(measure)
        return self

    def get(self, name: str, version: str | None = None) -> Measure:
        """Return the measure with the given name and version, defaulting to the highest version."""
        matches = [m for m in self if m.name == name and version in (None, m.version)]
        if not matches:
            available = ", ".join(f"{m.name}@{m.version}" for m in self)
            raise LookupError(
                f"no measure {name}@{version or 'latest'}; there are: {available}"
            )
        return max(
            matches, key=lambda m: [int(part) for part in re.findall(r"\d+", m.version)]
        )
