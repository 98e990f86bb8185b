"""Labels, keyword lists and price thresholds for the listings site."""

# Price types
MONTHLY = "mensuel"
DAILY = "journalier"
SUSPECT_DAILY = "journalier_suspect"
UNKNOWN_TYPE = "inconnu"
SCRAPED_PRICE_TYPES = (MONTHLY, DAILY, UNKNOWN_TYPE)
PRICE_TYPES = (MONTHLY, DAILY, SUSPECT_DAILY, UNKNOWN_TYPE)

# Price bands in ascending order, and their exclusive upper bounds
PRICE_BANDS = ("Très Bas", "Bas", "Moyen", "Élevé", "Luxe")
UNKNOWN_BAND = "Inconnu"
BAND_LABELS = (*PRICE_BANDS, UNKNOWN_BAND)
MONTHLY_BOUNDS = {"Très Bas": 3_000, "Bas": 6_000, "Moyen": 12_000, "Élevé": 25_000}
DAILY_BOUNDS = {"Très Bas": 200, "Bas": 400, "Moyen": 800, "Élevé": 1_500}
SALE_BOUNDS = {"Bas": 300_000, "Moyen": 800_000, "Élevé": 2_000_000}

# Default labels for missing values
NO_TITLE = "Sans titre"
NO_FLOOR = "Non précisé"
OTHER = "Autre"

# Site sections incorrectly scraped as city names, and their observed spellings
SITE_SECTIONS = ("cours et formations", "stages")
COURSES_AS_SCRAPED = "COURS ET FORMATIONS"
COURSES_AS_CLEANED = "Cours Et Formations"
COURSES_SPELLINGS = (COURSES_AS_SCRAPED, COURSES_AS_CLEANED, "cours et formations")
SECTION_SPELLINGS = (*COURSES_SPELLINGS, "STAGES", "Stages")

# District normalization: placeholder values, town centre spellings and words kept in lower case
DISTRICT_PLACEHOLDERS = (
    "toute la ville",
    "tout la ville",
    "toutes les villes",
    "autre secteur",
    "non précisé",
)
TOWN_CENTRE = "Centre Ville"
TOWN_CENTRE_SPELLINGS = ("centre ville", "centre-ville", "centreville", "centre")
FRENCH_PARTICLES = ("de", "du", "la", "le", "les", "au", "aux", "en", "et", "sur")

# URL keywords that identify property listings
PROPERTY_URL_WORDS = (
    "appartement",
    "maison",
    "villa",
    "studio",
    "bureau",
    "riad",
    "local",
    "immobilier",
)

# Title keywords that identify daily rentals, furnished homes and offices
DAILY_WORDS = ("jour", "quotidien", "vacances", "nuit", "week-end")
FURNISHED_WORDS = ("meubl",)
OFFICE_WORDS = ("bureau", "local", "plateau", "commercial", "professionnel")

# Title keywords by property type; the first match takes precedence
PROPERTY_TYPES = {
    "Bureau / Commercial": (*OFFICE_WORDS, "immeuble"),
    "Villa / Riad": ("villa", "riad"),
    "Studio": ("studio",),
    "Appartement": ("appart",),
}

# Stop words that rule out a comma-separated pair on a page as a location
LOCATION_STOP_WORDS = (
    "vendre",
    "louer",
    "categorie",
    "annonce",
    "immobilier",
    "appartement",
    "maison",
    "villa",
    "terrain",
    "bureau",
    "riad",
    "local",
    "ferme",
    "résidentiel",
    "commercial",
    "femmes",
    "ménage",
    "service",
    "agent",
    "agence",
    "contact",
    "appel",
    "whatsapp",
    "référence",
    "ref",
    "code",
)

# Keywords that map a page's attribute labels to fields; the first match takes precedence
ATTRIBUTE_LABELS = {
    "surface": ("surface",),
    "nb_chambres": ("chambre", "pièce"),
    "nb_salles_bain": ("salle", "bain"),
    "etage": ("étage", "etage"),
    "annee_construction": ("année", "construction"),
}
