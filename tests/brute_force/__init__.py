"""Pure Python reference implementation of the library's rules, using per-record nested loops.

It shares no code with the library, and is far too slow for anything but tests.
"""

from tests.brute_force import from_files, from_tables, libraries, recipes
from tests.brute_force.expected import EXPECTED

__all__ = ["EXPECTED", "from_files", "from_tables", "libraries", "recipes"]
