"""IPv4 column expressions. A valid address has four dotted octets (0-255), no leading zeros."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.columns import as_column

MAX_IPV4 = 2**32 - 1

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def is_ipv4(address: Column | str) -> Column:
    """Return true for a valid IPv4 address and false for anything else, including null."""
    address = as_column(address)
    return address.isNotNull() & address.rlike(_IPV4)


def ipv4_network_prefix(address: Column | str) -> Column:
    """Return the first two octets (the /16 prefix) of an IPv4 address, such as ``10.7``."""
    return F.substring_index(address, ".", 2)


def ipv4_to_long(address: Column | str) -> Column:
    """Convert an IPv4 address to an integer from 0 to 2**32 - 1, or null if it is invalid."""
    ip_long = F.lit(0).cast("bigint")
    for position in range(1, 5):
        octet = F.substring_index(F.substring_index(address, ".", position), ".", -1)
        ip_long = ip_long * 256 + octet.try_cast("bigint")
    return F.when(is_ipv4(address), ip_long)
