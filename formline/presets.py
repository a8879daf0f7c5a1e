"""Default lookups for the national league, used when a feed folder does not provide its own."""

# Venues grouped by state, territory or country.
VENUES_BY_REGION = {
    "SA": ["Adelaide Hills", "Adelaide Oval", "Norwood Oval", "Football Park"],
    "VIC": [
        "M.C.G.",
        "Docklands",
        "Eureka Stadium",
        "Kardinia Park",
        "Marvel Stadium",
        "GMHBA Stadium",
        "Mars Stadium",
    ],
    "QLD": ["Carrara", "Gabba", "Cazaly's Stadium", "Riverway Stadium"],
    "NSW": ["S.C.G.", "Sydney Showground", "Stadium Australia", "Blacktown"],
    "NT": ["Marrara Oval", "Traeger Park"],
    "TAS": ["Bellerive Oval", "York Park", "University of Tasmania Stadium"],
    "ACT": ["Manuka Oval", "UNSW Canberra Oval"],
    "WA": ["Perth Stadium", "Optus Stadium", "Subiaco"],
    "CHN": ["Jiangwan Stadium", "Adelaide Arena at Jiangwan Stadium"],
    "NZL": ["Wellington"],
}

# Maps each canonical club name (as used in fixtures) to its mascot, Indigenous or former names in the player feed.
ALIASES_BY_TEAM = {
    "Geelong": ["Geelong Cats"],
    "West Coast": ["West Coast Eagles", "Waalitj Marawar"],
    "Gold Coast": ["Gold Coast SUNS"],
    "Sydney": ["Sydney Swans"],
    "Greater Western Sydney": ["GWS GIANTS"],
    "Adelaide": ["Adelaide Crows", "Kuwarna"],
    "Port Adelaide": ["Yartapuulti"],
    "Melbourne": ["Narrm"],
    "St Kilda": ["Euro-Yroke"],
    "Fremantle": ["Walyalup"],
    "Western Bulldogs": ["Footscray"],
}
