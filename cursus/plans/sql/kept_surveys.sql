-- The survey rows that loads use.
FROM ${checked_surveys} WHERE contains(situation, '18 mois')
