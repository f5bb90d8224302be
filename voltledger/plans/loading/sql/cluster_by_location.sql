FROM registrations
