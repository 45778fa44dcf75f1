"""Drug plan coverage: formularies, restrictions, cost sharing and service areas.

A *plan* is identified by contract, plan and segment, and uses one *formulary*, a drug list that
many plans share. A *listing* is one drug (``rxcui``) on one formulary; the source data has one
row for each of the drug's *products* (``ndc``). A listing may be restricted by prior
authorization (``pa``), step therapy (``st``) or a quantity limit (``ql``).
"""
