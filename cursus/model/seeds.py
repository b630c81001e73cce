"""Default seed data for a new warehouse, used when the caller provides none."""

# Campaigns: id, year.
CAMPAIGNS = ((1, 2021), (2, 2022), (3, 2023))

# Study fields: id, code, display label, sector.
STUDY_FIELDS = (
    (1, "INFO", "Informatique", "Sciences"),
    (2, "MATH", "Mathématiques", "Sciences"),
    (3, "SCI-ING", "Sciences de l'ingénieur", "Sciences"),
    (4, "BIO", "Sciences de la vie et de la terre", "Sciences"),
    (5, "PHYS-CHIM", "Physique-Chimie", "Sciences"),
    (6, "DROIT", "Droit", "Droit & Éco"),
    (7, "ECO-GEST", "Économie & Gestion", "Droit & Éco"),
    (8, "MIAGE", "Méthodes Informatiques Appliquées à la Gestion", "Droit & Éco"),
    (9, "LETTR", "Lettres, Langues, Arts", "Lettres & SHS"),
    (10, "SHS", "Sciences Humaines et Sociales", "Lettres & SHS"),
    (11, "SANTE", "Santé", "Santé"),
    (12, "AUTRE", "Autre", "Autre"),
)
