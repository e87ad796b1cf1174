"""Every named query of the library by name, for the tests."""

from billwatch.plans import billing, enrichment, orders, reports

MODULES = (billing, enrichment, reports, orders,)


def query(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)
