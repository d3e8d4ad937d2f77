SELECT id_for_vendor, country, gdp_value FROM first_event_per_user LEFT JOIN country_gdp_tiers USING (country)
