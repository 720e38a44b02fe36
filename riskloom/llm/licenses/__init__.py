"""Detection of license names and notices in documents."""

from riskloom.llm.licenses.scan import find_licenses
from riskloom.llm.licenses.templates import FAMILY_NAMES, KNOWN_LICENSES, Template

__all__ = ["FAMILY_NAMES", "KNOWN_LICENSES", "Template", "find_licenses"]
