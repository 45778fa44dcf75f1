"""Identify markets where older adults' eye-care needs exceed supply, and recommend actions.

The analysis grain is the market *unit*: a metropolitan area or a single non-metro county.
Counties are keyed by ``fips``, providers by ``npi`` and services by billing code (``hcpcs``).
``svi`` is a county's Social Vulnerability Index, ``rucc`` its Rural-Urban Continuum Code,
``ma_pct`` its Medicare Advantage penetration, and ``mac`` its Medicare contractor jurisdiction.
"""
