SELECT t.uuid AS chw_id, t.identifier AS chw_username, n.given_name, n.middle_name, n.family_name,
       p.birthdate, p.gender, t.team_name AS team, t.team_uuid AS team_id, t.role_name AS team_role,
       l.name AS assigned_location, l.uuid AS location_id
FROM team_member t JOIN person p ON p.person_id = t.person_id
JOIN location l ON l.location_id = t.team_location_id
JOIN person_name n ON n.person_id = t.person_id
