"""Public reference data: states, contractor jurisdictions, billing codes and plan-file codes."""

# US postal codes by state or territory name, including alternative spellings in the source data.
STATE_CODES = {
    "Alabama": "AL",
    "Alaska": "AK",
    "Arizona": "AZ",
    "Arkansas": "AR",
    "California": "CA",
    "Colorado": "CO",
    "Connecticut": "CT",
    "Delaware": "DE",
    "Florida": "FL",
    "Georgia": "GA",
    "Hawaii": "HI",
    "Idaho": "ID",
    "Illinois": "IL",
    "Indiana": "IN",
    "Iowa": "IA",
    "Kansas": "KS",
    "Kentucky": "KY",
    "Louisiana": "LA",
    "Maine": "ME",
    "Maryland": "MD",
    "Massachusetts": "MA",
    "Michigan": "MI",
    "Minnesota": "MN",
    "Mississippi": "MS",
    "Missouri": "MO",
    "Montana": "MT",
    "Nebraska": "NE",
    "Nevada": "NV",
    "New Hampshire": "NH",
    "New Jersey": "NJ",
    "New Mexico": "NM",
    "New York": "NY",
    "North Carolina": "NC",
    "North Dakota": "ND",
    "Ohio": "OH",
    "Oklahoma": "OK",
    "Oregon": "OR",
    "Pennsylvania": "PA",
    "Rhode Island": "RI",
    "South Carolina": "SC",
    "South Dakota": "SD",
    "Tennessee": "TN",
    "Texas": "TX",
    "Utah": "UT",
    "Vermont": "VT",
    "Virginia": "VA",
    "Washington": "WA",
    "West Virginia": "WV",
    "Wisconsin": "WI",
    "Wyoming": "WY",
    "District of Columbia": "DC",
    "Washington D.C.": "DC",
    "Puerto Rico": "PR",
    "Guam": "GU",
    "Virgin Islands": "VI",
    "U.S. Virgin Islands": "VI",
    "American Samoa": "AS",
    "Northern Mariana Islands": "MP",
}

# The states of each Medicare Administrative Contractor (MAC) jurisdiction.
JURISDICTIONS = {
    "JE": ("CA", "HI", "NV"),
    "JF": ("AK", "AZ", "ID", "MT", "ND", "OR", "SD", "UT", "WA", "WY"),
    "J5": ("IA", "KS", "MO", "NE"),
    "J6": ("IL", "MN", "WI"),
    "J8": ("IN", "MI"),
    "J15": ("KY", "OH"),
    "JH": ("AR", "CO", "LA", "MS", "NM", "OK", "TX"),
    "JL": ("DE", "DC", "MD", "NJ", "PA"),
    "JJ": ("AL", "GA", "TN"),
    "JM": ("NC", "SC", "VA", "WV"),
    "JN": ("FL",),
    "JK": ("CT", "ME", "MA", "NH", "NY", "RI", "VT"),
}
STATE_JURISDICTION = {
    state: mac for mac, states in JURISDICTIONS.items() for state in states
}

# Billing (HCPCS) codes of retina procedures.
INJECTION_CODE = "67028"
IMAGING_CODE = "92134"
PROCEDURE_LABELS = {
    "67028": "Injection into the eye",
    "92134": "Retina scan (OCT)",
    "92133": "Optic nerve scan (OCT)",
    "92235": "Dye angiography of the retina",
    "92250": "Photography of the fundus",
}

# Billing (HCPCS) codes of injected retina drugs, mapped to drug class and active ingredient.
EYE_DRUGS = {
    "J0178": ("originator", "Aflibercept"),
    "J0177": ("originator", "Aflibercept, high dose"),
    "J2778": ("originator", "Ranibizumab"),
    "J2777": ("originator", "Faricimab-svoa"),
    "J0179": ("originator", "Brolucizumab-dbll"),
    "Q5124": ("biosimilar", "Ranibizumab-nuna"),
    "Q5128": ("biosimilar", "Ranibizumab-eqrn"),
    "Q5147": ("biosimilar", "Aflibercept-ayyh"),
    "Q5149": ("biosimilar", "Aflibercept-abzv"),
    "J2781": ("complement", "Pegcetacoplan"),
    "J2782": ("complement", "Avacincaptad pegol"),
}
DRUG_CLASSES = {code: drug_class for code, (drug_class, _) in EYE_DRUGS.items()}
DRUG_LABELS = {code: label for code, (_, label) in EYE_DRUGS.items()}
DRUG_CODES = tuple(EYE_DRUGS)
BIOSIMILAR_CODES = tuple(
    code for code in DRUG_CODES if DRUG_CLASSES[code] == "biosimilar"
)
LISTED_CODES = (*PROCEDURE_LABELS, *DRUG_CODES)

# Codes used in the plan files. Supply codes are not ordered by days of supply.
PLAN_TYPES = {"H": "MA", "R": "MA_REGIONAL", "S": "PDP"}
PLAN_TYPE_LABELS = {
    "MA": "Local Medicare Advantage plan",
    "MA_REGIONAL": "Regional Medicare Advantage plan",
    "PDP": "Stand-alone drug plan",
    "OTHER": "Other plan",
}
SNP_LABELS = {
    "0": "No special needs",
    "1": "Chronic or disabling condition",
    "2": "Dual-eligible",
    "3": "Institutional",
}
PHASE_LABELS = {"0": "Pre-deductible", "1": "Initial coverage", "3": "Catastrophic"}
SUPPLY_LABELS = {"1": "30-day", "2": "90-day", "3": "Other", "4": "60-day"}

# Pharmacy channels: preferred and standard retail, preferred and standard mail order.
CHANNELS = ("pref", "nonpref", "mail_pref", "mail_nonpref")
