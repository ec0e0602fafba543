"""Load plans: the generic ``load`` and ``run_source`` entry points, and the end-to-end jobs built on them."""

from quayside.operators.contracts import Contract
from quayside.operators.incremental import Cursor
from quayside.plans.loading import LoadRejected, LoadResult, load
from quayside.plans.spec import TableSpec

__all__ = ["Contract", "Cursor", "LoadRejected", "LoadResult", "TableSpec", "load"]
